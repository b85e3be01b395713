from cubemill.cli import main

main()
