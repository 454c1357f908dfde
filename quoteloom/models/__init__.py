"""Models trained on the quote history, for capacity planning and feed monitoring."""
