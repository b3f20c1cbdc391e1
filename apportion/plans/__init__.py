"""Composed jobs: the wired dataflow, named queries and batch runs."""
