"""Models: staging, intermediates, marts, analyses and checks, as DataFrame functions."""
