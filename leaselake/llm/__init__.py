"""Operators that turn a raw text corpus into training data for language models.

``queries`` holds one ready-made job per operator over a folder of tables;
the other modules hold the operators, each usable on any DataFrame.
"""
