"""Readers: sample sheets, bedGraph lines, region lists, level files and wide matrices."""
