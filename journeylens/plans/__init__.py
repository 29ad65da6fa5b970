"""End-to-end plans: stages shared by the jobs, and the jobs themselves."""
