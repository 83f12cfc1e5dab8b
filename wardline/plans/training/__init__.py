"""Plans that prepare data for, train and evaluate the form models."""
