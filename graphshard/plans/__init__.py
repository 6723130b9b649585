"""End-to-end jobs: from raw source tables to written, key-sorted exports."""
