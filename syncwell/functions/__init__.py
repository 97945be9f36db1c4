"""Column-level helpers: JSON classification, record ids, map overlays and time parsing."""
