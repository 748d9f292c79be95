"""Stage 2: weight each seat in a class, and allocate teachers' instructional pay across their seats."""
