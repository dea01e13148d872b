"""Analytics for air quality, monitoring stations and weather."""
