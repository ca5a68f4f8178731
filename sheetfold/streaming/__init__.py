"""Incremental jobs: uploads and reviewer replies read as streams."""
