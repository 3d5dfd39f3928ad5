"""End-to-end jobs: each wires the operators into one plan per output table."""
