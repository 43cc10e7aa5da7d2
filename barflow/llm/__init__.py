"""Operators that turn raw documents into language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to a folder of tables with production parameters.
"""
