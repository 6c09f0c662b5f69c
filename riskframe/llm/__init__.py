"""Preparing language-model training data: documents, web pages, chats and vectors.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Nothing else in the library depends on this
subpackage.
"""
