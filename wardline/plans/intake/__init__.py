"""Plans that load forms into the patients and admissions tables."""
