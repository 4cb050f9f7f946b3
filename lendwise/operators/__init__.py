"""Reports and bulk operators over the library tables."""
