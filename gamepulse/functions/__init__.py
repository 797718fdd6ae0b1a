"""Scalar Column expressions shared by the operators."""
