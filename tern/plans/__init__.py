"""The jobs: each module groups the transformations of one subject area."""
