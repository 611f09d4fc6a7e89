"""Tests for the lendmill package."""
