"""Tests for the salesmix library."""
