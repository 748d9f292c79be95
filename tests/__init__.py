"""Test suite for perpupil."""
