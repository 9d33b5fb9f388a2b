"""Toxicity detection: a recurrent ``network`` scores word windows, and the ``classifier`` takes each text's maximum."""
