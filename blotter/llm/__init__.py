"""Web text preprocessing for LLM training: conversion, filtering, deduplication and packing.

The operators take a DataFrame of documents, pages or conversation turns. They tolerate nulls in
any column, duplicate rows, and extra columns with any name.
`queries` applies each operator to its table with the production settings.

Nothing else in the library depends on this package.
"""
