"""Tests for the tierhouse library."""
