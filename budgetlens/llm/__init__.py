"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface; :mod:`budgetlens.llm.queries`
applies them to the ``documents``, ``benchmark``, ``conversations`` and ``embeddings`` tables.
"""
