"""DataFrame -> DataFrame building blocks: ranked lists, directory, admissions, models."""
