"""Tests for the homesift library."""
