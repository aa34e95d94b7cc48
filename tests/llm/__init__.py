"""Tests for corpus preparation."""
