"""Store analytics: sales, costs, nearby-store benchmarks and staffing."""
