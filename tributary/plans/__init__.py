"""End-to-end jobs over an input folder, each returning a DataFrame."""
