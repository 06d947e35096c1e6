"""Operators that turn a web corpus into training data for language models. No other package imports this one."""
