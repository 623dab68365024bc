"""Fitted models: preprocessing, scoring, explanations and persistence. See ``evenlend.training`` for model fitting."""
