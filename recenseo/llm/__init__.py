"""Operators for preparing language-model training text: filtering, deduplication, tokenising, sharding.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to whole tables. Nothing outside this subpackage imports it.
"""
