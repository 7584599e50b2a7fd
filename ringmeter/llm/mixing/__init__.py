"""Resample a corpus to target weights: ``domains`` predicts domain probabilities, ``rates`` fits sampling rates."""
