"""Batch jobs: extract, land, catalogue, cleanse, normalize, load and maintain."""
