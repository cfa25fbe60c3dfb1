"""Tests for the terracetalk library."""
