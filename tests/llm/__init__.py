"""Tests for the corpus operators. All texts, pages and labels are synthetic."""
