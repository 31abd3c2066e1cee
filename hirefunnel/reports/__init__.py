"""Exact reports for advertisers, by company, campaign, publisher and job."""
