"""Compositions of operators: the enrolment table build, cleaning, statistics and models."""
