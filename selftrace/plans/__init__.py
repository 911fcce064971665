"""Whole source plans composed from the operators, each with reference SQL used by the tests."""
