"""DataFrame -> DataFrame analyses, grouped by subject."""
