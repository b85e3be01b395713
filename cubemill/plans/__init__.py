"""Cube planning: specifications, sizing and selection of the cubes to materialize."""
