"""Dashboard reports on sales and traffic, and SQL access for analysts."""
