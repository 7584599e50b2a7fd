"""Weakly supervised toxicity scoring: labelling functions (``voters``), a ``label_model`` and a ``classifier``."""
