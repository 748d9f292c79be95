"""Stage 1: clean district payroll, match teachers to employees and flag instructional pay."""
