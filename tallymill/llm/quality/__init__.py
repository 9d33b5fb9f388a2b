"""Quality filtering: text ``signals``, and threshold ``rules`` with a certified bound on the false rejection rate."""
