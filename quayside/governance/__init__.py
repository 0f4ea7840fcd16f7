"""Role-based data access: column masking, row-level security, tags and column classification."""
