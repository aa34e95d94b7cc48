"""Tests for the stockpot library."""
