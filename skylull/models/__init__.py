"""Statistical and machine learning models of flights and traffic."""
