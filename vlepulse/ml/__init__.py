"""Random-forest models of course outcomes: tuning, fitting, scoring and explanation."""
