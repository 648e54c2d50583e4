"""The jobs, one package per subject.

In each package, ``queries`` holds the entry points that take a session and a landing folder, and ``sql``
states the same results in DuckDB SQL, written independently so that the tests can compare the two.
"""
