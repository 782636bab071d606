"""Distributed operators that remain parallel under heavy key skew."""
