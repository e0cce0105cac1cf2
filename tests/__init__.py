"""Tests for the warehouse. All rows created by these tests are synthetic."""
