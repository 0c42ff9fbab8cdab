"""DataFrame to DataFrame operators: cleaning, marts, analytics and models."""
