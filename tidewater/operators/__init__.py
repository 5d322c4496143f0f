"""Operators: plain DataFrame -> DataFrame functions over gauge readings."""
