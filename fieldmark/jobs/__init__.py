"""End-to-end, file-based jobs for training, prediction, scoring and loading."""
