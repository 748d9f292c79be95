"""Stage 4: allocate each category's spending to the students who benefit from it."""
