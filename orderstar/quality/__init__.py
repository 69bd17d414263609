"""Input profiling and table constraint validation."""
