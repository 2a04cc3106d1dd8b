"""Graph analysis of investigators connected by shared studies."""
