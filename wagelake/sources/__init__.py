"""Readers for delivered tables and writers for the lake layers."""
