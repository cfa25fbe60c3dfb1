"""Queries for the league reports and their stages. None of them write output."""
