"""Ready-made jobs: each reads a folder of plant tables and returns one result."""
