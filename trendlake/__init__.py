"""Spark jobs that turn regional trending-video charts into a queryable data lake."""
