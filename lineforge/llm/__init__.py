"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that works on any DataFrame with the named columns, and the
ready-made job that applies it to the stored tables. The modules use the rest of the library, and
nothing outside this subpackage uses them.
"""
