"""The published models and reports, as DataFrame-to-DataFrame functions."""
