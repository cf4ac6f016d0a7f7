"""Tests for the dayfold library."""
