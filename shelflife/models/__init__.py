"""Fitted models that help to choose retention durations."""
