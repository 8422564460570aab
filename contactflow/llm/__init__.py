"""Corpus preparation for language-model training: filtering, linking, cleaning and mixing documents."""
